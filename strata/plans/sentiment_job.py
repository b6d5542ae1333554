"""The whole comment-sentiment job, as resumable stages.

Stages, each kept with a fingerprint of its inputs and settings:

1. columnar copies of the three inputs (only the columns the job reads);
2. training rows: hand labels joined to comments, 0/1 targets, n-gram features, halves,
   read from the inputs themselves, so that training alone copies nothing;
3. the model unit: vocabulary on all training rows and two logistic regressions on
   the 'train' half, with held-out ROC AUC recorded for each;
4. scored rows: story comments passing the sarcasm-quote filter, scored and thresholded;
5. facts: one row per scored comment and story row;
6. seven CSV reports: by story, day, state, comment score and story score, and the
   ten most positive and most negative stories.

A stage's fingerprint includes its predecessors' fingerprints, so a changed input
or setting rebuilds that stage and every later one, while a rerun with nothing
changed reuses everything and computes nothing new.  A stop at any point leaves
at most a half-written attempt folder without a marker, which is never read.

Later deliveries of comments and stories are scored by the saved model unit and added
to the facts; what was scored before stays as it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import models as model_ops
from strata.operators import sentiment as ops
from strata.operators.models import FittedModels, evaluate_held_out, scoring_rows, training_rows
from strata.session import work_path
from strata.sources import fs, model_store
from strata.sources.sinks import read_csv_report, write_csv_report
from strata.sources.stages import StageStore, fingerprint
from strata.sources.tables import spread, table_path

INPUT_COLUMNS = {
    "comments": ("id", "link_id", "author_flair_text", "body", "created_utc", "score"),
    "submissions": ("id", "title", "score"),
    "comment_labels": ("Input_id", "labeldem", "labelgop", "labeldjt"),
}

# Report name to its shares and the column that names and orders its lines.
REPORTS = {
    "story": (ops.sentiment_by_submission, "submission_id"),
    "day": (ops.sentiment_by_day, "date"),
    "state": (ops.sentiment_by_state, "state"),
    "comment_score": (ops.sentiment_by_comment_score, "comment_score"),
    "story_score": (ops.sentiment_by_story_score, "story_score"),
}
TOP_REPORTS = {"top_positive": "pos_percent", "top_negative": "neg_percent"}


@dataclass(frozen=True)
class JobSettings:
    min_df: int = model_ops.MIN_DF
    reg_param: float = model_ops.REG_PARAM
    max_iter: int = model_ops.MAX_ITER
    seed: int = 0
    fit_rows: int = model_ops.FIT_ROWS
    pos_threshold: float = ops.POS_THRESHOLD
    neg_threshold: float = ops.NEG_THRESHOLD
    drop: str = "both"


class JobStopped(RuntimeError):
    """Raised by ``stop_after`` to interrupt a run between stages."""


@dataclass
class JobResult:
    facts: DataFrame
    reports: dict[str, str]
    metrics: dict
    built: list[str] = field(default_factory=list)
    reused: list[str] = field(default_factory=list)


class SentimentStages:
    """The job's stages over one set of inputs and settings, each built at most once.

    Any caller may ask for a single stage (the training rows, the model unit); the
    stages it depends on are reused when finished or built first.  Model queries and
    the whole job share one root, so a model trained by one is reused by the others.
    """

    def __init__(self, spark: SparkSession, inputs: dict[str, str], root: str,
                 settings: JobSettings = JobSettings()):
        self.spark, self.inputs, self.settings = spark, inputs, settings
        self.store = StageStore(spark, root)
        self.cfg = asdict(settings)
        self._copies: dict[str, DataFrame] | None = None
        self._fps = {name: self.input_fp(name, path) for name, path in inputs.items()}
        self._memo: dict[str, object] = {}

    def input_fp(self, name: str, path: str) -> str:
        return fingerprint("copy", name, INPUT_COLUMNS[name], fs.source_signature(self.spark, path))

    def source(self, name: str, path: str) -> DataFrame:
        return spread(self.spark.read.parquet(path).select(*INPUT_COLUMNS[name]))

    def copies(self) -> dict[str, DataFrame]:
        if self._copies is None:
            self._copies = {name: self.store.table(f"copy_{name}", self._fps[name],
                                                   lambda n=name: self.source(n, self.inputs[n]))
                            for name in INPUT_COLUMNS}
        return self._copies

    def fp(self, stage: str) -> str:
        if stage == "training":
            return fingerprint("training", self._fps["comments"], self._fps["comment_labels"], self.cfg["seed"])
        if stage == "model":
            return fingerprint("bounded model", self.fp("training"), self.cfg["min_df"], self.cfg["reg_param"],
                               self.cfg["max_iter"], self.cfg["fit_rows"])
        if stage == "scored":
            return fingerprint("scored rows", self.fp("model"), self._fps["comments"], self._fps["submissions"],
                               self.cfg["pos_threshold"], self.cfg["neg_threshold"], self.cfg["drop"])
        if stage == "facts":
            return fingerprint("facts", self.fp("scored"))
        raise KeyError(stage)

    def training(self) -> DataFrame:
        if "training" not in self._memo:
            self._memo["training"] = self.store.table(
                "training", self.fp("training"),
                lambda: training_rows(*(self.source(n, self.inputs[n]) for n in ("comments", "comment_labels")),
                                      self.settings.seed))
        return self._memo["training"]

    def model_path(self) -> str:
        if "model_path" not in self._memo:
            training = self.training()
            settings = self.settings

            def build_model(folder: str) -> dict:
                fitting = model_ops.fitting_rows(training, settings.fit_rows)
                vectorizer = model_ops.fit_count_vectorizer(training, min_df=settings.min_df, fitted_on=fitting)
                unit = model_ops.train_unit(fitting, vectorizer, settings.reg_param, settings.max_iter)
                model_store.save_unit(self.spark, unit, folder)
                fitted = FittedModels(vectorizer, unit, training, settings.fit_rows)
                held_out = evaluate_held_out(self.spark, fitted).collect()
                return {"auc_test": {r.target: r.auc_test for r in held_out}, "n_train": held_out[0].n_train}

            self._memo["model_path"] = self.store.build_path("model", self.fp("model"), build_model)
        return self._memo["model_path"]

    def model(self):
        """The loaded model unit (vocabulary and both classifiers)."""
        if "model" not in self._memo:
            self._memo["model"] = model_store.load_unit(self.spark, self.model_path())
        return self._memo["model"]

    def metrics(self) -> dict:
        self.model_path()
        info = self.store.info("model", self.fp("model")) or {}
        return {k: info[k] for k in ("auc_test", "n_train") if k in info}

    def scored(self) -> DataFrame:
        if "scored" not in self._memo:
            c = self.copies()
            self.model()
            self._memo["scored"] = self.store.table("scored", self.fp("scored"),
                                                    lambda: self.score(c["comments"], c["submissions"]))
        return self._memo["scored"]

    def score(self, comments: DataFrame, submissions: DataFrame) -> DataFrame:
        """Comments with a story among ``submissions``, scored and thresholded by the saved model unit."""
        scored = model_ops.score(self.model(), scoring_rows(comments, submissions, self.settings.drop), "body")
        # The texts stay where they are; writing them once more would cost as much as scoring them.
        return ops.threshold_labels(scored.drop("features", "body", "title", "link_id"),
                                    self.settings.pos_threshold, self.settings.neg_threshold)

    def facts(self) -> DataFrame:
        if "facts" not in self._memo:
            scored = self.scored()
            self._memo["facts"] = self.store.table("facts", self.fp("facts"), lambda: ops.sentiment_facts(scored))
        return self._memo["facts"]

    def reports(self) -> dict[str, str]:
        return self.write_reports(self.facts(), self.copies()["submissions"], self.fp("facts"))

    def write_reports(self, facts: DataFrame, submissions: DataFrame, facts_fp: str) -> dict[str, str]:
        """The folder of each of the seven reports on ``facts``, written unless they exist."""
        def build_reports(folder: str) -> None:
            for name, (report, line) in REPORTS.items():
                write_csv_report(report(facts), f"{folder}/{name}", [F.col(line).asc_nulls_last()])
            stories = ops.story_sentiment(ops.sentiment_by_submission(facts), submissions)
            for name, by in TOP_REPORTS.items():
                write_csv_report(ops.top_stories(stories, by), f"{folder}/{name}",
                                 [F.col(by).desc(), "submission_id", F.col("title").asc_nulls_last()])

        root = self.store.build_path("reports", fingerprint("seven reports", facts_fp), build_reports)
        return {n: f"{root}/{n}" for n in [*REPORTS, *TOP_REPORTS]}

    def append(self, deliveries: Sequence[dict[str, str]]) -> JobResult:
        """Extend the facts by later ``deliveries`` (paths of comments and submissions), in their order.

        A new comment meets all stories so far, an older one only the new stories, so every
        pair is scored once, by the classifiers saved for the first inputs.  A delivery that
        was taken in before is reused; one that a stop cut short is taken in again from its start.
        """
        self.model()
        facts, fp = self.facts(), self.fp("facts")
        comments, submissions = self.copies()["comments"], self.copies()["submissions"]
        for delivery in deliveries:
            fps = {n: self.input_fp(n, delivery[n]) for n in ("comments", "submissions")}
            new = {n: self.store.table(f"copy_{n}", fps[n], lambda n=n: self.source(n, delivery[n])) for n in fps}
            every_story = submissions.unionByName(new["submissions"])
            fp = fingerprint("append", fp, fps)
            added = self.store.table("facts", fp, lambda: ops.sentiment_facts(
                self.score(new["comments"], every_story).unionByName(self.score(comments, new["submissions"]))))
            facts, submissions = facts.unionByName(added), every_story
            comments = comments.unionByName(new["comments"])
        reports = self.write_reports(facts, submissions, fp)
        return JobResult(facts, reports, self.metrics(), list(self.store.built), list(self.store.reused))


def run_sentiment_job(spark: SparkSession, inputs: dict[str, str], root: str,
                      settings: JobSettings = JobSettings(), stop_after: str | None = None) -> JobResult:
    """Run (or resume) the job over Parquet ``inputs`` (table name to path) under ``root``."""
    stages = SentimentStages(spark, inputs, root, settings)
    steps = (("copies", stages.copies), ("training", stages.training), ("model", stages.model),
             ("scored", stages.scored), ("facts", stages.facts))
    for name, step in steps:
        step()
        if stop_after == name:
            raise JobStopped(name)
    reports = stages.reports()
    if stop_after == "reports":
        raise JobStopped("reports")
    store = stages.store
    return JobResult(stages.facts(), reports, stages.metrics(), list(store.built), list(store.reused))


def job_inputs(tables_dir: str) -> dict[str, str]:
    return {name: table_path(tables_dir, name) for name in INPUT_COLUMNS}


def stages_for(spark: SparkSession, tables_dir: str) -> SentimentStages:
    """The shared stages of the job over the tables in ``tables_dir``."""
    return SentimentStages(spark, job_inputs(tables_dir), work_path(spark, "sentiment_job"))


def sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole job (reusing finished stages) and return its facts."""
    return run_sentiment_job(spark, job_inputs(tables_dir), work_path(spark, "sentiment_job")).facts


def read_reports(spark: SparkSession, reports: dict[str, str]) -> DataFrame:
    """Every line of the job's reports: ``report, position, value, title, pos_percent, neg_percent``.

    ``position`` counts a report's lines from 1, and ``value`` is the story, day, state or
    score that a line is about.
    """
    # A report is one file read by one task; the low 33 bits of the generated id count its rows.
    position = (F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1).cast("int")
    lines = []
    for name, path in reports.items():
        title = "title string, " if name in TOP_REPORTS else ""
        report = read_csv_report(spark, path, f"{REPORTS.get(name, REPORTS['story'])[1]} string, {title}"
                                              "pos_percent double, neg_percent double")
        lines.append(report.select(
            F.lit(name).alias("report"), position.alias("position"), F.col(report.columns[0]).alias("value"),
            (F.col("title") if title else F.lit(None).cast("string")).alias("title"), "pos_percent", "neg_percent"))
    return reduce(DataFrame.unionByName, lines)


def sentiment_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job and read its seven CSV reports back, line by line."""
    return read_reports(spark, run_sentiment_job(spark, job_inputs(tables_dir), work_path(spark, "sentiment_job")).reports)


def sentiment_job_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job, then rerun it: the rerun reuses every finished stage and returns the same facts."""
    root = work_path(spark, "sentiment_job")
    run_sentiment_job(spark, job_inputs(tables_dir), root)
    rerun = run_sentiment_job(spark, job_inputs(tables_dir), root)
    if rerun.built:
        raise RuntimeError(f"a rerun with unchanged inputs rebuilt {rerun.built}")
    return rerun.facts
