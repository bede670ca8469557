"""Customer analytics for retail invoice lines on Spark: cleaning, RFM scoring, segments, churn, cohorts and streams."""
