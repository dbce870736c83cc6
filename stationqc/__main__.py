"""Entry point for ``python -m stationqc`` and ``spark-submit``."""

from stationqc.cli import main

if __name__ == "__main__":
    main()
