"""Build one dataset from a folder of raw tables and store it as Parquet.

The report of the data tests is stored first; then failing error tests stop the run.

    python -m feira.jobs NAME SOURCE_DIR TARGET_PATH
    python -m feira.jobs --list
"""

from __future__ import annotations

import sys

from feira.jobs import datasets


def main(argv: list[str]) -> None:
    """Run the named dataset and replace the table at the target path."""
    found = datasets()
    if argv[:1] == ["--list"]:
        for name, fn in sorted(found.items()):
            print(f"{name:45s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    name, source, target = argv
    from feira.session import build_session
    from feira.sources.sinks import overwrite_table
    spark = build_session(f"feira-{name}")
    stored = overwrite_table(found[name](spark, source), target)
    if name == "review_tests_report":
        from feira.plans.checks import raise_on_errors
        raise_on_errors(stored)


if __name__ == "__main__":
    main(sys.argv[1:])
