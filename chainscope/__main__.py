"""Run one job from the command line.

    python -m chainscope <job> <tables_dir> [--out PATH] [--show N] [--param key=value ...]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (refusing to overwrite).  ``--param`` passes keyword arguments,
for example ``--param target=1ExampleAddress --param k=20``.
"""

from __future__ import annotations

import argparse
import ast
import os

from pyspark.sql import SparkSession

from chainscope.plans import (
    activity,
    features,
    flows,
    handover,
    markets,
    modelling,
    quality,
    raw,
    sketches,
)
from chainscope.session import local_session

MODULES = (activity, features, flows, handover, markets, modelling, quality, raw, sketches)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and not name.startswith("_") and fn.__code__.co_varnames[:2] == ("spark", "tables_dir"):
                found[name] = fn
    return found


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    table = jobs()
    parser = argparse.ArgumentParser(prog="chainscope", description="Run a ledger job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    # spark-submit sets this variable; its master and settings hold then.
    submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    spark = SparkSession.builder.appName("chainscope").getOrCreate() if submitted else local_session()
    result = table[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
