"""Entry point for ``python -m songwire`` and ``spark-submit``."""

from songwire.cli import main

if __name__ == "__main__":
    main()
