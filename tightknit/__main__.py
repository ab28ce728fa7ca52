"""Entry point for ``python -m tightknit`` and ``spark-submit``."""

from tightknit.cli import main

if __name__ == "__main__":
    main()
