"""End-to-end runs: reports over a table folder and command-line batch jobs."""
