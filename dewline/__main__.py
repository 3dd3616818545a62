"""CLI entry point for ``python -m dewline`` and ``spark-submit dewline/__main__.py``."""

from dewline.cli import main

if __name__ == "__main__":
    main()
