"""Command-line entry point: ``python -m ebbtide --help``."""

from ebbtide.cli import main

if __name__ == "__main__":
    main()
