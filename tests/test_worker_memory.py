"""Tests for Python worker memory overhead and the number of workers per task. All data is synthetic."""

import tracemalloc

import numpy as np
from pyspark.sql.functions import col

from flowsieve.functions.cells import numbers_at
from flowsieve.models.attacker import Attacker
from flowsieve.models.feedback import run_feedback_rounds
from flowsieve.models.heads import NetworkHead
from flowsieve.models.network import Network
from flowsieve.operators.census import Census
from flowsieve.settings import TrainOptions
from flowsieve.storage import materialize


def test_scoring_peak_memory_is_below_input_size():
    rng = np.random.default_rng(1)
    head = NetworkHead(Network.initial((66, 132, 66, 10), rng))
    rows = rng.normal(size=(20_000, 66))
    tracemalloc.start()
    try:
        terms = head.terms(rows)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < rows.nbytes
    assert np.allclose(terms, head.network.run(rows)[0], rtol=0, atol=1e-12)


def test_per_line_field_indices_stay_aligned_across_parsing_blocks(spark):
    df = spark.range(1300, numPartitions=1).selectExpr(
        "concat(id, ',', -id) AS cells", "array(int(id % 3)) AS at"
    )
    parsed = df.select(numbers_at(col("cells"), col("at"))[0]).collect()
    assert [row[0] for row in parsed] == [(i, -i, None)[i % 3] for i in range(1300)]


def test_feedback_rounds_use_one_python_worker_per_task(spark, monkeypatch, capsys):
    arrow_eval_counts = []

    def spy_on_plan(action):
        def wrapper(df, *args):
            df.explain()
            arrow_eval_counts.append(capsys.readouterr().out.count("ArrowEvalPython"))
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(
        "flowsieve.models.feedback.materialize", spy_on_plan(materialize)
    )
    input_df = spark.range(40).selectExpr(
        "if(id < 20, 'train', 'validation') AS split_name",
        "id % 2 AS label_id",
        "int(id % 2) AS label_binary",
        "array(float(id / 40), float(id % 2)) AS features",
    )
    monkeypatch.setattr(type(input_df), "collect", spy_on_plan(type(input_df).collect))
    detector = NetworkHead(Network.initial((2, 4, 1), np.random.default_rng(1)))
    (result,) = run_feedback_rounds(
        spark,
        Attacker.learn(input_df),
        detector,
        Census.of(input_df),
        TrainOptions(feedback_rounds=1),
    )
    assert result.samples.count() == 10 and max(arrow_eval_counts) == 1
