"""Command-line entry point."""

from tidymill.cli import main

if __name__ == "__main__":
    main()
