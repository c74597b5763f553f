"""Split leakage and the comparison report on small tables with known answers."""

from tremolo.operators.datasets import split_leakage
from tremolo.operators.runs import comparison_report


def test_leakage_counts_only_direct_training_neighbours(spark):
    rows = [
        ("healthy", 0, 0, "train"), ("healthy", 0, 1, "test"), ("healthy", 0, 2, "train"),
        ("healthy", 0, 3, "val"), ("healthy", 0, 4, "test"), ("broken", 0, 1, "test"), ("broken", 10, 5, "train"),
    ]
    splits = spark.createDataFrame(rows, "state string, load int, window_id long, split string")
    found = {r["state"]: tuple(r)[2:] for r in split_leakage(splits).collect()}
    assert found == {"healthy": (2, 1, 0.5, 1 / 3), "broken": (1, 0, 0.0, 1 / 3)}


def test_report_keeps_requests_whose_model_is_missing(spark):
    requests = spark.createDataFrame([(1, "a.json"), (2, "gone.json"), (3, None)], "request_id long, model_file string")
    scores = spark.createDataFrame([("a.json", 10, 7), ("ann.json", 10, 9)], "model_file string, n long, correct long")
    found = {r["request_id"]: r for r in comparison_report(requests, scores, "ann.json").collect()}
    assert tuple(found[1])[2:] == ("success", 10, 9, None, "success", 10, 7, None)
    assert tuple(found[2])[6:9] == ("error", None, None) and "gone.json" in found[2]["snn_message"]
    assert found[3]["snn_message"].startswith("Error: ") and found[3]["ann_status"] == "success"
    no_ann = comparison_report(requests, scores.where("model_file = 'a.json'"), "ann.json").where("request_id = 1").first()
    assert (no_ann["ann_status"], no_ann["snn_status"]) == ("error", "success")
