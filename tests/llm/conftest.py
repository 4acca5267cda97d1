import pytest


@pytest.fixture(scope="session")
def shared_spark(spark, tmp_path_factory):
    """The test session with a checkpoint folder."""
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return spark


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: copies, near copies, a shared passage, NULL, blanks, a long text and repeated rows."""
    base = [f"word{i * 7 % 83} is{i}" for i in range(60)]
    passage = " ".join(f"Shared{i}" for i in range(25))
    long = " ".join(f"l{i % 997}x{i % 13}" for i in range(6000))
    rows = [
        " ".join(base),
        " ".join(base),
        " ".join(base[:57] + ["new end here"]),
        "start of one " + passage + " and its end.",
        "another\n" + passage + "\tgoes on",
        passage + " " + passage,
        None,
        "",
        " \n\t ",
        "two words",
        "two words",
        long,
        long + " tail",
        "Ünïcode ß 漢字 " * 12,
    ]
    return list(enumerate(rows, 1)) + [(14, rows[13]), (None, rows[0])]
