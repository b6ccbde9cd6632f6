"""Command-line submissions resolved the way the entry point reads its arguments.

Only tokens holding ``=`` count. The key is the text before the first ``=``
and the value the text up to the next ``=``; a later token with the same key
wins. A token with nothing but ``=`` after its first ``=`` has no value at
all, which stops the program: the submission is ``bad_args``. Integer
settings that are absent or not a plain 32-bit integer take their defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinal_forest.functions import strict_int

COMMANDS = ("convertFire", "convertRisk", "loadForest", "saveForest")
# Settings and their defaults when absent or unparsable.
INT_SETTINGS = (("numClasses", "num_classes", 6), ("numTrees", "num_trees", 16),
                ("maxDepth", "max_depth", 5), ("maxBins", "max_bins", 16))
DEFAULT_ANSWER_FILE = "fileAnswer.txt"


def resolve_args(subs: DataFrame) -> DataFrame:
    """Add ``status``, ``settings`` (map of effective raw values) and resolved columns."""
    toks = F.filter("args", lambda t: F.instr(t, "=") > 0)
    # the value runs to the next '='; nothing but '=' after the first one means no value
    entries = F.transform(
        toks,
        lambda t: F.struct(
            F.substring_index(t, "=", 1).alias("k"),
            F.substring_index(F.substring(t, F.instr(t, "=") + 1, F.lit(1 << 30)), "=", 1).alias("v"),
            F.substring(t, F.instr(t, "=") + 1, F.lit(1 << 30)).rlike(r"\A=*\z").alias("bad"),
        ),
    )
    df = subs.withColumn("_e", entries)
    bad = F.exists("_e", lambda e: e["bad"])
    keys = F.transform("_e", lambda e: e["k"])
    # later tokens win: keep an entry only when its key does not occur again after it
    last = F.filter(
        "_e",
        lambda e, i: ~F.exists(F.slice(keys, i + 2, F.greatest(F.size(keys) - i - 1, F.lit(0))),
                               lambda k: k == e["k"]),
    )
    df = df.withColumn("status", F.when(bad, F.lit("bad_args")).otherwise(F.lit("ok")))
    df = df.withColumn(
        "_m", F.when(~bad, F.map_from_entries(F.transform(last, lambda e: F.struct(e["k"], e["v"]))))
    )
    m = F.col("_m")
    is_ok = F.col("status") == "ok"
    cols = {}
    for key, name, default in INT_SETTINGS:
        cols[name] = F.when(is_ok, F.coalesce(strict_int(m[key]), F.lit(default)))
        cols[f"_{name}_defaulted"] = F.when(is_ok, strict_int(m[key]).isNull())
    fa = m["fileAnswer"]
    cols["file_answer"] = F.when(is_ok, F.when(fa.isNotNull() & (fa != ""), fa).otherwise(F.lit(DEFAULT_ANSWER_FILE)))
    cmds = F.filter(
        F.array(*[F.when(m[c].isNotNull() & (m[c] != ""), F.lit(c)) for c in COMMANDS]),
        lambda c: c.isNotNull(),
    )
    cols["commands"] = F.when(is_ok, cmds).otherwise(F.array().cast("array<string>"))
    for key, name in (("convertFire", "convert_fire"), ("convertRisk", "convert_risk"),
                      ("loadForest", "load_forest"), ("data", "data"), ("saveForest", "save_forest")):
        cols[name] = F.when(is_ok, m[key])
    cols["dataset"] = F.when(
        is_ok,
        F.when(m["dataset"].isNotNull(), m["dataset"]).when(m["saveForest"].isNotNull(), F.lit("")),
    )
    return df.withColumns(cols).drop("_e", "_m")
