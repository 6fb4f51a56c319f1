"""Case-triage analytics for aircraft technical-support dossiers, on Spark.

The package turns raw dossier, message and link exports into typed tables,
derives case, message, approval and delivery facts, scores and ranks cases
from configurable weighted rules, applies rep edits, comments and escalations
in bulk, renders daily team digests and reconciles two versions of a table.

Every operator takes and returns DataFrames and composes with
``DataFrame.transform``; nothing collects table data to the Spark driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
