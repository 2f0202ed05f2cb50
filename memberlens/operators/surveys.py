"""Member satisfaction: distinct surveys per score on the overall-satisfaction question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import contains_ci, month_end

KEY = ["location_key", "month_end"]


def satisfaction_answers(survey_answers: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Answer keys of the overall-satisfaction question with a real (non-skipped, non-NULL) code."""
    code = F.col("numeric_code")
    return survey_answers.where(
        contains_ci("question_prompt", config.satisfaction_prompt_substring)
        & code.isNotNull() & (code != config.skipped_answer_code)
    ).select("answer_key")


def member_surveys(surveys: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return surveys.where(F.col("membership_flag") == config.member_survey_flag).select("survey_key")


def satisfaction_distribution_from(scoped_responses: DataFrame, surveys: DataFrame, survey_answers: DataFrame,
                                   config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct member surveys per (park, survey month), in total and per score.

    A response counts when its survey is a member survey and its answer belongs
    to the overall-satisfaction question. A score counts only when it is exactly
    the score's digit, so '5.0' or out-of-range values count in the total only,
    and a survey that answered twice counts once per distinct score it gave.
    Counted in two stages: flags per survey, then counts per month.
    """
    rows = (
        scoped_responses.select("location_key", "survey_key", "answer_key", "survey_date", "score")
        .join(member_surveys(surveys, config), "survey_key", "left_semi")
        .join(satisfaction_answers(survey_answers, config), "answer_key", "left_semi")
        .withColumn("month_end", month_end("survey_date"))
    )
    score = F.col("score")
    per_survey = rows.groupBy("location_key", "month_end", "survey_key").agg(
        *[F.coalesce(F.bool_or(F.coalesce(score == str(k), F.lit(False))), F.lit(False)).alias(f"s{k}")
          for k in config.satisfaction_scores])
    has = F.col("survey_key").isNotNull()
    return per_survey.groupBy(*KEY).agg(
        F.count_if(has).alias("osat_member_count"),
        *[F.count_if(has & F.col(f"s{k}")).alias(f"osat_{k}") for k in config.satisfaction_scores],
    )
