"""Account mailing statistics: recent e-mail volumes and monthly campaign counts."""
