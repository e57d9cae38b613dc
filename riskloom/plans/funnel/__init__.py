"""The e-mail funnel from signup to payment: stages, cohorts, segments, A/B tests and revenue."""
