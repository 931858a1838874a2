"""Column expressions: report dates, time buckets and labels, JSON fields,
URL network locations, text clean-up, currency conversion, code tables."""
