"""CLI entry point for the corpus jobs: `python -m tallyhouse.llm JOB DATA_DIR [options]`."""

from tallyhouse.cli import main
from tallyhouse.llm import jobs

JOBS = (
    jobs.toxicity_scores,
    jobs.quality_verdicts,
    jobs.near_duplicates,
    jobs.license_findings,
    jobs.predicted_languages,
    jobs.language_model_scores,
    jobs.most_similar_documents,
    jobs.masked_token_counts,
    jobs.sentence_piece_ids,
    jobs.packed_pieces,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
