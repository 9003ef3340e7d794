import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCRIPT = """
import sys
sys.path.append(sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()
from orderlens.llm import simhash, toxicity
docs = spark.createDataFrame([(1, "some words"), (2, "some words"), (3, None)], "doc_id long, text string")
spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(sys.argv[2] + "/labels.parquet")
kept = simhash.keep_one_per_group(spark, toxicity.drop_toxic(spark, docs, sys.argv[2]), sys.argv[2])
print("kept", sorted(r.doc_id for r in kept.collect()))
"""


def test_workers_without_the_package_get_its_code():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", SCRIPT, ROOT, folder], cwd=folder, env=env, capture_output=True, text=True, timeout=300)
    assert "kept [1, 3]" in ran.stdout, ran.stderr[-2000:]
