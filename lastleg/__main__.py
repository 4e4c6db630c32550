"""Entry point for ``python -m lastleg`` and ``spark-submit``."""

from lastleg.cli import main

if __name__ == "__main__":
    main()
