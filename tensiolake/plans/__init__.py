"""Bronze, Silver and Gold jobs and the reports built on them (DataFrame in, DataFrame out)."""
