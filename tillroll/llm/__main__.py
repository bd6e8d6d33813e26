from tillroll.cli import discover_jobs, main
from tillroll.llm import jobs

main(available=discover_jobs(jobs))
