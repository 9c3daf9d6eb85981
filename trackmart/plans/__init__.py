"""End-to-end pipelines that load source files into the warehouse.

- `keyed`: a resumable, file-level incremental load of a star schema with unique keys.
- `staged`: a bulk load through two staging tables.
- `dated`: an idempotent scheduled load for one date or a date range.
- `serving`: the compact CSV export and three lookup tables.
"""
