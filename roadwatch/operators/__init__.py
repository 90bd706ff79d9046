"""DataFrame-to-DataFrame operators over passages, the registry, areas, tasks and the feed."""
