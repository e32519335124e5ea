"""The severity model on held-out texts.  The words are made up; `bad` and `vile` stand for abuse."""

import random

from pyspark.sql import functions as F

from ratewise.llm.toxicity import add_severity, grades_of, train_severity


def test_held_out_accuracy_and_order(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(1600):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(5, 200))]
        grade = rng.choice([0, 0, 0, 0, 0, 1, 2])
        for _ in range(rng.randint(1, 3) if grade else 0):
            words.insert(rng.randint(0, len(words)), rng.choice([["Bad,", "awful"], ["Vile", "rotten"]][grade - 1]))
        rows.append((i, " ".join(words)))
        labels.append((i, 0 if grade == 2 else 1, int(grade > 0)))
    labels += [(5000, 1, 1), (None, 1, 1), (0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grades = grades_of(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    model = train_severity(docs, grades.where("doc_id % 4 != 0"))
    tested = add_severity(docs.join(grades, "doc_id").where("doc_id % 4 = 0"), model)
    assert tested.where("is_toxic = (grade > 0)").count() >= 0.99 * tested.count()
    means = [r.m for r in tested.groupBy("grade").agg(F.avg("severity").alias("m")).orderBy("grade").collect()]
    assert means[0] < 0.2 and means[1] > 0.8 and means[2] > means[1] + 0.4

    odd = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "vile " * 9000, "x")], "doc_id long, text string, Severity string")
    got = add_severity(odd, model).collect()
    assert [r.is_toxic for r in got] == [False, False, True] and got[0].text is None
    assert got[2].severity == add_severity(odd.limit(0).union(spark.createDataFrame([(2, "vile", "x")])), model).first().severity
    assert add_severity(odd.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    graded = spark.createDataFrame([(1, "a", 0)], "doc_id long, text string, grade int")
    for labelled in (graded, graded.limit(0)):
        assert add_severity(graded, train_severity(graded, labelled)).first().is_toxic is False
