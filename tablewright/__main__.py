"""Entry point for ``python -m tablewright`` and application file for spark-submit."""

from tablewright.cli import main

if __name__ == "__main__":
    main()
