"""Entry point for ``python -m nightledger``; can also be passed to ``spark-submit``."""

from nightledger.cli import main

if __name__ == "__main__":
    main()
