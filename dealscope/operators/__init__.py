"""Generic relational operators that are independent of the CRM domain and stay parallel under data skew."""
