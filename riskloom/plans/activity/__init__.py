"""Activity log reports and access to the job journal stored in the log."""
