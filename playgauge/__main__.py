"""Entry point for ``python -m playgauge`` and for ``spark-submit``."""

from playgauge.cli import main

if __name__ == "__main__":
    main()
