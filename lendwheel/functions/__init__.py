"""Column expressions shared by the operators. All except ``match_form`` use Spark built-ins."""
