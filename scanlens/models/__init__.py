"""Statistical models of hosts: classification, risk scoring, clustering, similarity search and outlier detection."""
