"""Entry point for running a job by name with ``python -m pledgebook`` or ``spark-submit``."""

from pledgebook.cli import main

raise SystemExit(main())
