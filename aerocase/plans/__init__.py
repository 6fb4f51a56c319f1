"""Named jobs: whole pipelines from a folder of tables to result tables."""
