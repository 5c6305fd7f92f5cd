"""Models that predict salary, seniority, role and future demand from job postings."""
