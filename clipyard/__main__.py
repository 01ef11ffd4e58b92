"""Entry point for ``python -m clipyard`` and for ``spark-submit``."""

from clipyard.cli import main

if __name__ == "__main__":
    main()
