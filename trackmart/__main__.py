"""CLI entry point for `python -m trackmart` and `spark-submit`."""

from trackmart.cli import main

raise SystemExit(main())
