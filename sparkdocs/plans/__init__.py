"""Query plan building blocks that keep tasks balanced under data skew."""
