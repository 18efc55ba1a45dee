"""Entry point for ``python -m learngain`` and ``spark-submit``."""

from learngain.cli import main

if __name__ == "__main__":
    main()
