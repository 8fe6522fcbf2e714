"""One sorted text file, written by many tasks.

Each task of a sorted snapshot writes its lines at their final place in the
file, which follows from the sizes of the parts before it.  A task that runs
again writes the same bytes to the same place.
"""

from __future__ import annotations

import os
import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ordering import PART
from tallyframe.session import ship_by_value
from tallyframe.sources.bytefiles import local_path

ship_by_value(sys.modules[__name__])


def _write_at(path: str, starts: dict[int, int]):
    def run(batches):
        at = None
        with open(path, "r+b") as writer:
            for pdf in batches:
                for part, lines in pdf.groupby(PART, sort=False)["value"]:
                    if at is None:
                        at = writer.seek(starts[part])
                    at += writer.write("".join(f"{line}\n" for line in lines).encode())
        yield pd.DataFrame({"written": [0 if at is None else 1]})
    return run


def write_one_file(snapshot: DataFrame, line: str, folder: str) -> None:
    """Write the column ``line`` of a ``sorted_snapshot`` as one file of the new ``folder``.

    Stores without writes at a given place, which are all but local and
    mounted ones, get the file from one task that reads the parts in order.
    """
    lines = snapshot.select(F.col(line).alias("value"), PART)
    local = local_path(folder)
    if local is None:
        lines.coalesce(1).select("value").write.mode("errorifexists").text(folder)
        return
    os.makedirs(local)
    # One row for each task that sorted, however many lines there are.
    sizes = lines.groupBy(PART).agg(F.sum(F.octet_length("value") + 1).alias("size")).orderBy(PART).collect()
    starts, total = {}, 0
    for row in sizes:
        starts[row[PART]], total = total, total + row["size"]
    draft = f"{local}/.part-00000.txt"
    with open(draft, "xb") as writer:
        writer.truncate(total)
    lines.mapInPandas(_write_at(draft, starts), "written int").agg(F.sum("written")).collect()
    os.rename(draft, f"{local}/part-00000.txt")
