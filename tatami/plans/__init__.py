"""Pipelines: the weekly load of facts from the log and the rebuild of the marts."""
