"""Customer retention analytics on Apache Spark: from invoice lines to churn scores, campaigns and KPIs."""
