"""Entry point for ``python -m toteflow`` and ``spark-submit``."""

from toteflow.cli import main

if __name__ == "__main__":
    main()
