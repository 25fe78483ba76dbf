-- Every request decided under the standard policy.
SELECT * FROM ${scenario_decisions} WHERE scenario_id IS NULL
