"""Entry point for ``python -m foldwise`` and for ``spark-submit``."""

from foldwise.cli import main

if __name__ == "__main__":
    main()
