"""Entry point for `python -m claimwing`."""

from claimwing.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
