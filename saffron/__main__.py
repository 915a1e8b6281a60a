"""Run one job from the command line.

    python -m saffron list
    python -m saffron <job> <root> [--master local[8]] [--show 20] [--write PATH]

``root`` is the folder holding the input tables as ``<name>.parquet``.  The
result is shown, or written as Parquet to ``--write`` (replacing earlier
output there).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from saffron.plans import charts, corpus, cover, cover_anomalies, daily_music, mail, music, recipe_search, recipes, stored_plays, timed_music
from saffron.streaming import mail as mail_stream
from saffron.streaming import plays as play_stream
from saffron.streaming import recipes as recipe_stream

MODULES = [music, timed_music, daily_music, charts, stored_plays, play_stream, cover, cover_anomalies, recipes, recipe_search, recipe_stream,
           mail, mail_stream, corpus]


def jobs() -> dict[str, object]:
    """Public job functions of the plan modules, by name, that need no more than ``(spark, root)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if fn.__module__ == module.__name__ and not name.startswith("_") and needed == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="saffron", description="Run one saffron job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--write", default=None, help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job or missing root; try 'list' ({len(available)} jobs)")
    from saffron.session import build_session

    spark = build_session(args.master or "local[*]", f"saffron-{args.job}")
    result = available[args.job](spark, args.root)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
