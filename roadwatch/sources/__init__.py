"""Readers of the stored tables, the database dimension and the live feed."""

from roadwatch.sources.tables import (
    Database,
    Tables,
    read_areas,
    read_areas_jdbc,
    read_feed,
    read_monitor_cameras,
    read_passages,
    read_tasks,
    read_tasks_jdbc,
    read_watch_plates,
    table_path,
)

__all__ = [
    "Database", "Tables", "read_areas", "read_areas_jdbc", "read_feed", "read_monitor_cameras",
    "read_passages", "read_tasks", "read_tasks_jdbc", "read_watch_plates", "table_path",
]
