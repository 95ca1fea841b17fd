"""Models for search relevance, page view imputation, category assignment and link prediction."""
