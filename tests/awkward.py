"""Generate a copy of the sample tables with synthetic edge-case values injected."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskweave.sources.schemas import IDENTIFIERS, SCHEMAS

PROTECTED_COLUMNS = {
    *IDENTIFIERS,
    *"target line_id line_text file_name feature_version model_name column_name".split(),
    *"c_custkey o_orderkey l_orderkey".split(),
}
EDGE_CASE_VALUES = {
    pa.float64(): [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.5, 365243.0],
    pa.int32(): [None, 0, -1, 365243, -40000, -40001],
    pa.string(): [
        *[
            None,
            "",
            " ",
            "NA",
            "null",
            "XNA",
            "xna",
            "XNA ",
            "Unknown",
            "Declined ",
            "#",
        ],
        *[
            'say "hi", twice',
            "it's",
            "back\\slash",
            "`a.b`",
            "${env:HOME}",
            "two\nlines",
        ],
        *["é", "é", "Ａ", "\U0001f600", "cr\r\nlf", "cr\ronly", "long" * 100],
    ],
}
FILES_PER_TABLE = 3


def write_edge_case_copy(
    source_dir: Path, target_dir: Path, fraction: float = 0.02
) -> None:
    """Copy each table as multi-file Parquet, replacing a fraction of its values with edge cases."""
    rng = random.Random(1)
    for name in [*SCHEMAS, "customer", "orders", "lineitem"]:
        table = pq.read_table(source_dir / f"{name}.parquet")
        for index, field in enumerate(table.schema):
            if field.name not in PROTECTED_COLUMNS:
                choices = EDGE_CASE_VALUES.get(field.type, [None])
                values = [
                    rng.choice(choices) if rng.random() < fraction else value
                    for value in table[index].to_pylist()
                ]
                table = table.set_column(index, field, pa.array(values, field.type))
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            rows = table.take(list(range(part, table.num_rows, FILES_PER_TABLE)))
            pq.write_table(
                rows, target_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
