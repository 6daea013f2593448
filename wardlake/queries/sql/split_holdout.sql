-- with: labelled
SELECT row_id, IF(is_test, 'test', 'train') AS subset FROM labelled
