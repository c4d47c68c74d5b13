"""Entry point for `python -m backshop` and for spark-submit."""

from backshop.cli import main

if __name__ == "__main__":
    main()
