"""End-to-end CLI tests, from raw input files to results."""

import pyarrow.parquet as pq
import pytest

from tests import brute_force, odd_tables
from tests.helpers import assert_same_rows, to_records, run_sql, table
from threadwarden import cli
from threadwarden.jobs.scoring import read_published_comments
from threadwarden.jobs.store import CommentStore
from threadwarden.operators.cleaning import Cleaner
from threadwarden.plans import ingestion_sql, reports_sql
from threadwarden.sources.topics import FolderTopic
from threadwarden.streaming.dashboard import Dashboard
from threadwarden.streaming.monitor import DETAILS

pytestmark = pytest.mark.usefixtures("spark")


def run(command, *flags, **options):
    cli.main(
        [command, *flags, *(f"--{k.replace('_', '-')}={v}" for k, v in options.items())]
    )


@pytest.fixture
def raw_pages(tmp_path, odd_dir):
    """Write one raw API response for each of two videos and return the CLI options to read them."""
    for video, texts in {"one": ["Ko dc!", "bad"], "two": ["vui"]}.items():
        (tmp_path / "pages" / video).mkdir(parents=True)
        body = odd_tables.make_page_body([{"textDisplay": text} for text in texts])
        (tmp_path / "pages" / video / "1.json").write_text(body.replace(",", ",\n"))
    return {"pages": tmp_path / "pages", "page_format": "json", "assets": odd_dir}


def test_query_writes_result_to_parquet(odd_dir, tmp_path):
    run("query", name="label_counts", data=odd_dir, output=tmp_path / "counts")
    assert_same_rows(
        pq.read_table(tmp_path / "counts"), run_sql(odd_dir, reports_sql.LABEL_COUNTS)
    )


def test_score_pages_filters_by_video(spark, raw_pages, tmp_path):
    topic = FolderTopic(f"{tmp_path}/scored")
    url = "https://host.test/watch?v=one"
    run(
        "score-pages",
        **raw_pages,
        video=url,
        output=topic.path,
        quarantine=tmp_path / "aside",
    )
    cleaned_df = read_published_comments(spark, topic).select("clean_comment")
    assert_same_rows(cleaned_df, [["không được rồi"], ["bad"]])


def test_separate_stages_match_combined_pipeline(spark, raw_pages, tmp_path):
    def drain(command, output, **options):
        run(
            command,
            "--drain",
            output=tmp_path / output,
            checkpoint=tmp_path / command,
            **options,
        )

    drain("stream-pages", "scored", **raw_pages, quarantine=tmp_path / "aside")
    drain(
        "monitor",
        "mixed",
        source=tmp_path / "scored",
        leaderboard=tmp_path / "offenders",
    )
    drain("relay", "relayed", source=tmp_path / "mixed", log=tmp_path / "log")
    drain("dashboard", "tables", source=tmp_path / "relayed")
    drain("moderate", "together", **raw_pages)

    staged = Dashboard(spark, f"{tmp_path}/tables")
    combined = Dashboard(spark, f"{tmp_path}/together/dashboard")
    assert_same_rows(
        staged.feed.read().select("raw_comment"), [["Ko dc!"], ["bad"], ["vui"]]
    )
    assert_same_rows(staged.summary(), combined.summary())


def test_classifier_is_trained_from_csv_files_and_served(spark, raw_pages, tmp_path):
    for split in ("train", "dev", "test"):
        lines = [
            f"{['vui day', 'bad fool', 'được away'][i % 3]},{i % 3}" for i in range(30)
        ]
        (tmp_path / f"{split}.csv").write_text(
            "\n".join(["free_text,label_id", *lines])
        )
    model_dir = tmp_path / "model"
    topic = FolderTopic(f"{tmp_path}/scored")
    paths = {name: tmp_path / name for name in ("output", "checkpoint", "mixed_topic")}

    run("train-classifier", data=tmp_path, model=model_dir)
    # A fully trained model is reused, so the labeled data is never read.
    unreadable_dir = tmp_path / "gone"
    (unreadable_dir / "labeled_comments.parquet").mkdir(parents=True)
    paths |= {
        "model": model_dir,
        "train_on": unreadable_dir,
        "scored_topic": topic.path,
    }
    run("moderate", "--drain", **raw_pages, **paths)

    assert {row["f1_score"] for row in table(str(model_dir), "test_report")} == {1.0}
    labels_df = read_published_comments(spark, topic).select("raw_comment", "label")
    assert_same_rows(labels_df, [("vui", 0), ("bad", 1), ("Ko dc!", 2)])
    assert (
        FolderTopic(str(paths["mixed_topic"])).sent_by(spark, DETAILS).read().count()
        == 3
    )
    summary_df = Dashboard(spark, f"{tmp_path}/output/dashboard").summary()
    assert_same_rows(summary_df.select("latest_count", "n_details"), [(1, 1)] * 3)


def test_assets_are_imported_from_csv_files(spark, odd_dir, tmp_path):
    files = {
        "rules/token.csv": "rule_key,rule_value\nko,không\n",
        "rules/phrase.csv": "rule_key,rule_value\nv/v,về việc\n",
        "lists/compound.csv": "entry_text\nvề việc\n",
        "examples/train.csv": "abb,start_index,end_index,cmt,origin\ncv,0,2,cv mới,công việc\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    sources = {name: tmp_path / name for name in ("rules", "lists", "examples")}

    run("import-assets", **sources, weights=odd_dir, output=tmp_path / "assets")

    comment_df = spark.range(1).selectExpr("'KO v/v' AS raw")
    cleaned_df = Cleaner.load(spark, f"{tmp_path}/assets").clean(comment_df, "raw")
    assert_same_rows(cleaned_df, [("KO v/v", "không về_việc")])


def test_archive_is_scored_with_a_newly_trained_model(spark, odd_dir, tmp_path):
    paths = {"data": odd_dir, "assets": odd_dir, "model": f"{tmp_path}/model"}

    run("train-serving-model", **paths)
    run("score-archive", **paths, output=tmp_path / "scored")

    scored = to_records(spark.read.parquet(f"{tmp_path}/scored"))
    assert len(scored) == len(table(odd_dir, "video_comments"))
    model = brute_force.conv_model(paths["model"])
    assert all(row["label"] == model.label(row["clean_text"]) for row in scored)


def test_comments_are_upserted_into_the_store(spark, odd_dir, tmp_path):
    run("merge-comments", data=odd_dir, output=tmp_path)
    expected = run_sql(odd_dir, ingestion_sql.UPSERT_COMMENT_STORE)
    assert_same_rows(CommentStore(spark, str(tmp_path)).read(), expected)


def test_abbreviation_model_is_trained(odd_dir, tmp_path):
    run("train-expansions", data=odd_dir, output=tmp_path)
    weights = table(f"{tmp_path}/model", "expansion_weights")
    assert {row["origin"] for row in weights} == {"công việc", "nhắn tin"}


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "top_offenders\n    Rank all users" in capsys.readouterr().out
