"""Entry point for `python -m pregame` and for spark-submit."""

from pregame.cli import main

if __name__ == "__main__":
    main()
