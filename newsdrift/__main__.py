"""Command-line entry point."""

from newsdrift.cli import main

if __name__ == "__main__":
    main()
