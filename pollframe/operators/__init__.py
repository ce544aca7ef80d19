"""DataFrame-to-DataFrame jobs over the questionnaire tables."""
