"""DataFrame operators: headers, unions, joins, field resolution and row steps."""
