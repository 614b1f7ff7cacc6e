"""Data quality checks for data loss, inconsistencies, untracked changes and crawl coverage."""
