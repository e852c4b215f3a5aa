"""Fixed cases of the text rules.  All lines and messages are made up."""
from rillet.operators import changelogs
from rillet.operators import records as rec
from tests.conftest import tables_dir


def test_a_last_carriage_return_is_part_of_a_field(spark):
    lines = spark.createDataFrame([(0, "Mina,5,\r"), (1, "Mina,5,"), (2, ",,\r")], "i int, value string")
    reasons = {r.i: r.reason for r in rec.line_rejects(lines, keep=["i"]).collect()}
    assert reasons == {0: "not_integer", 1: "too_few_fields", 2: "not_integer"}


def test_a_changelog_may_be_cut_inside_a_pair(spark):
    rows = [(1, "+I", "a", 1, 1), (2, "-U", "a", 1, 1), (2, "+U", "a", 3, 4)]
    schema = "seq long, op string, name string, sum_point long, sum_xp long"
    for cut in range(4):
        state = spark.createDataFrame([], changelogs.CURRENT_SCHEMA)
        for part in (rows[:cut], rows[cut:], rows[cut:]):
            state = changelogs.apply_changes(state, spark.createDataFrame(part, schema))
        assert [tuple(r) for r in changelogs.live_totals(state).collect()] == [("a", 3, 4, 2)]


def test_paths_of_landed_files_are_decoded(spark, scratch):
    import os

    from rillet.sources.files import read_landed_files

    os.makedirs(f"{scratch}/my dir")
    with open(f"{scratch}/my dir/a+b c%.csv", "w") as file:
        file.write("a,1,2\n")
    assert [r.file_path for r in read_landed_files(spark, f"file://{scratch}").collect()] == ["my dir/a+b c%.csv"]


def test_score_lines_are_written_as_text(spark):
    from rillet.plans.stream_queries import score_lines_to_text
    from rillet.plans.topic_queries import score_lines_total_score

    folder = tables_dir("sf0.001")
    want = [f"({r.name},{r.total_score})" for r in score_lines_total_score(spark, folder).collect()]
    assert want and sorted(r.value for r in score_lines_to_text(spark, folder).collect()) == sorted(want)
