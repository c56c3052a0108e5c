"""Test that the example in the package README runs as written."""

import re
from pathlib import Path

from tillhouse import llm
from tillhouse.llm.jobs import RANK_FILE
from tillhouse.sources.tables import load_table


def test_readme_example_runs(spark, small_tables, tokenizer_dir, tmp_path):
    namespace = {
        name: load_table(spark, small_tables, name)
        for name in ("documents", "benchmark")
    }
    namespace |= {
        "spark": spark,
        "folder": tmp_path,
        "rank_file": f"{tokenizer_dir}/{RANK_FILE}",
    }
    readme = Path(llm.__file__).with_name("README.md").read_text()
    exec("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)), namespace)

    shards_df = spark.read.parquet(f"{tmp_path}/shards").join(
        namespace["documents"], "doc_id"
    )
    sizes = [
        size for _, _, size in shards_df.groupBy("lang", "shard").count().collect()
    ]
    assert len(sizes) == 4 and 20 < min(sizes) and max(sizes) <= min(sizes) + 1
