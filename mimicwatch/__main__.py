"""Entry point for ``python -m mimicwatch`` and for ``spark-submit``."""

from mimicwatch.cli import main

if __name__ == "__main__":
    main()
