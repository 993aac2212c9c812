"""CLI entry point for ``python -m roomtide``."""

from roomtide.cli import main

raise SystemExit(main())
