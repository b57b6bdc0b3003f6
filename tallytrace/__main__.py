"""Run with ``python -m tallytrace``, or pass this file to ``spark-submit``."""

from tallytrace.cli import main

if __name__ == "__main__":
    main()
