"""Entry point for ``python -m linegauge`` and ``spark-submit``."""

from linegauge.cli import main

raise SystemExit(main())
