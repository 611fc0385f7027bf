"""Entry point for ``python -m railtidy`` and for ``spark-submit``."""

from railtidy.cli import main

main()
