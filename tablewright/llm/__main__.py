"""``python -m tablewright.llm``: the corpus reports on the command line."""

from tablewright.cli import main
from tablewright.llm import queries

REPORTS = (
    queries.near_duplicate_report,
    queries.quality_report,
    queries.toxicity_report,
    queries.packing_report,
    queries.repeat_report,
    queries.contamination_report,
    queries.secret_report,
    queries.language_model_report,
    queries.token_store_report,
    queries.chat_report,
)

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
