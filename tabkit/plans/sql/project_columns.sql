-- Name, age, sex and clinic of every row.
SELECT name, age, sex, clinic FROM screening_responses
