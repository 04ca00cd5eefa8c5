"""Run a corpus job from the command line: `python -m reelstar.llm JOB DATA_DIR [options]`."""

from reelstar.cli import main
from reelstar.llm import queries

JOBS = (
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.quality_grades,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.simhash_components,
    queries.benchmark_contamination,
    queries.balanced_shards,
    queries.token_file_index,
    queries.packed_pieces,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS}, program="reelstar.llm")
